-- Week-over-week change of volumes (growth) and rates (difference) over complete weeks.
with r as (
  select *, applied / nullif(orders, 0) as apply_rate, shipped / nullif(applied, 0) as ship_rate,
    shipped / nullif(orders, 0) as order_ship_rate
  from {{complete_weeks}}
), l as (
  select *, lag(orders) over w as p_orders, lag(applied) over w as p_applied, lag(shipped) over w as p_shipped,
    lag(apply_rate) over w as p_apply_rate, lag(ship_rate) over w as p_ship_rate, lag(order_ship_rate) over w as p_order_ship_rate
  from r window w as (order by week_end)
)
select week_end, orders, case when p_orders is null then null when p_orders = 0 then case when orders > 0 then cast('Infinity' as double) else cast('-Infinity' as double) end else cast(orders - p_orders as double) / p_orders end as orders_change,
  applied, case when p_applied is null then null when p_applied = 0 then case when applied > 0 then cast('Infinity' as double) else cast('-Infinity' as double) end else cast(applied - p_applied as double) / p_applied end as applied_change,
  shipped, case when p_shipped is null then null when p_shipped = 0 then case when shipped > 0 then cast('Infinity' as double) else cast('-Infinity' as double) end else cast(shipped - p_shipped as double) / p_shipped end as shipped_change,
  apply_rate, apply_rate - p_apply_rate as apply_rate_change,
  ship_rate, ship_rate - p_ship_rate as ship_rate_change,
  order_ship_rate, order_ship_rate - p_order_ship_rate as order_ship_rate_change
from l
