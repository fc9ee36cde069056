-- Unpaid rent and the part of it expected to come in, by month, judged on 2025-09-14.
with schedule as (
  select cast(refund_date as date) as due, coalesce(money, 0) as money,
    case when cast(reality_refund_date as date) <= date '2025-09-14' then cast(reality_refund_date as date) end as paid
  from {{instalment_dedup}} where refund_date is not null
), lags as (
  select distinct paid - due as k from schedule where paid is not null
), shares as (
  select k, count(*) filter (where paid - due = k) / count(*) as share
  from lags join schedule on due + cast(k as int) <= date '2025-09-14' and (paid is null or paid - due >= k) group by k
), unpaid as (
  select due, sum(money) as money from schedule where paid is null group by due
), days as (
  select due, due + cast(k as int) as day, money, share * coalesce(product(1 - share) over (partition by due order by k rows between unbounded preceding and 1 preceding), 1) as chance
  from unpaid join shares on due + cast(k as int) > date '2025-09-14'
), months as (
  select date_trunc('month', due) as month, money as due_amount, 0 as expected from unpaid
  union all select date_trunc('month', day), 0, cast(money as double) * chance from days where chance > 0
)
select cast(month as date) as month, sum(due_amount) as due_amount, cast(sum(expected) as double) as expected_amount from months group by month
