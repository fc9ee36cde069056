-- Daily funnel totals summed over Monday-Sunday weeks that have all seven dates.
with daily as (
  select order_date, sum(orders) as orders, sum(applied) as applied, sum(shipped) as shipped
  from {{funnel}} group by order_date
), weeks as (
  select cast(order_date + ((7 - isodow(order_date)) % 7) * interval 1 day as date) as week_end, *
  from daily
)
select week_end, strftime(min(order_date), '%Y%m%d') || '-' || strftime(max(order_date), '%Y%m%d') as week_label,
  cast(sum(orders) as bigint) as orders, cast(sum(applied) as bigint) as applied, cast(sum(shipped) as bigint) as shipped
from weeks group by week_end having count(distinct order_date) = 7
