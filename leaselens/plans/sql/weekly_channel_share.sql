-- Each channel's share of the week's orders, applications and shipments over complete weeks.
with f as (select *, cast(order_date + ((7 - isodow(order_date)) % 7) * interval 1 day as date) as week_end from {{funnel}}),
full_weeks as (select week_end from f group by week_end having count(distinct order_date) = 7),
per as (
  select channel, week_end, sum(orders) as orders, sum(applied) as applied, sum(shipped) as shipped
  from f where week_end in (select week_end from full_weeks) group by channel, week_end
), tot as (
  select week_end, sum(orders) as t_orders, sum(applied) as t_applied, sum(shipped) as t_shipped from per group by week_end
)
select channel, week_end, cast(orders as bigint) as orders,
  orders / nullif(t_orders, 0) as order_share, applied / nullif(t_applied, 0) as applied_share,
  shipped / nullif(t_shipped, 0) as shipped_share, applied / nullif(orders, 0) as apply_rate,
  shipped / nullif(applied, 0) as ship_rate, shipped / nullif(orders, 0) as order_ship_rate
from per join tot using (week_end)
