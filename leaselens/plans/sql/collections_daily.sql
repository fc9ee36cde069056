-- Amounts due and collected per due date up to 2025-09-14.
with sched as (
  select * exclude (rn) from (
    select *, row_number() over (partition by order_id, sort order by refund_date desc nulls last, seq desc) as rn from instalments)
  where rn = 1
), late as (
  select *, case when refund_date is not null then cast(greatest(0, date_diff('day', cast(refund_date as date),
      coalesce(cast(reality_refund_date as date), date '2025-09-14'))) as integer) end as days_late
  from sched
)
select cast(refund_date as date) as due_date, count(*) as instalments,
  sum(coalesce(money, 0)) as due_amount, sum(coalesce(real_pay_money, 0)) as paid_amount,
  count(*) filter (where reality_refund_date is null) as unpaid,
  sum(coalesce(real_pay_money, 0)) / nullif(sum(coalesce(money, 0)), 0) as collection_rate
from sched where refund_date is not null and cast(refund_date as date) <= date '2025-09-14'
group by 1
