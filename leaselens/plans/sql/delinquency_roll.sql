-- Moves of contracts between lateness buckets from one month end to the next, up to 2025-09-14.
with schedule as (
  select order_id, cast(refund_date as date) as due, cast(reality_refund_date as date) as paid, coalesce(money, 0) as money
  from {{instalment_dedup}} where refund_date is not null
), ends as (
  select last_day(cast(m as date)) as month_end
  from (select unnest(generate_series((select date_trunc('month', min(due)) from schedule), timestamp '2025-09-14', interval 1 month)) as m)
), book as (
  select e.month_end, s.order_id, min(due) filter (where paid is null or paid > month_end) as first_open,
    coalesce(sum(money) filter (where (paid is null or paid > month_end) and due < month_end), 0) as amount
  from ends e join schedule s on true where month_end <= date '2025-09-14' group by e.month_end, s.order_id having min(due) <= month_end
), named as (
  select *, case when first_open is null then 'closed' when month_end - first_open <= 0 then 'current' when month_end - first_open <= 30 then 'd1_30'
    when month_end - first_open <= 60 then 'd31_60' when month_end - first_open <= 90 then 'd61_90' else 'd91_plus' end as bucket
  from book
), moves as (
  select n.month_end, coalesce(p.bucket, 'new') as from_bucket, n.bucket as to_bucket, count(*) as contracts, sum(n.amount) as overdue_amount
  from named n left join named p on p.order_id = n.order_id and p.month_end = date_trunc('month', n.month_end) - interval 1 day
  group by all
)
select *, contracts / sum(contracts) over (partition by month_end, from_bucket) as roll_rate from moves
