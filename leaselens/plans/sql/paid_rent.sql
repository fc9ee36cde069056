-- Paid total and first-period rent per order.
with sched as (
  select * exclude (rn) from (
    select *, row_number() over (partition by order_id, sort order by refund_date desc nulls last, seq desc) as rn from instalments)
  where rn = 1
), late as (
  select *, case when refund_date is not null then cast(greatest(0, date_diff('day', cast(refund_date as date),
      coalesce(cast(reality_refund_date as date), date '2025-09-14'))) as integer) end as days_late
  from sched
)
select order_id, sum(coalesce(real_pay_money, 0)) as paid_total,
  cast(coalesce(max(money) filter (where sort = 1), 0) as decimal(18, 2)) as first_rent, count(*) as periods
from sched group by order_id
