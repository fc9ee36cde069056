-- Weekly merchant funnel over the Sunday-ending weeks wholly inside the first-to-last order date range, gaps as 0.
with mf as (select *, cast(order_date + ((7 - isodow(order_date)) % 7) * interval 1 day as date) as week_end from {{merchant_funnel}}),
b as (select min(order_date) as a, max(order_date) as z from mf),
weeks as (
  select cast(unnest(generate_series(a + ((8 - isodow(a)) % 7) * interval 1 day + interval 6 day,
                                     z - (isodow(z) % 7) * interval 1 day, interval 7 day)) as date) as week_end
  from b
), grid as (select m.merchant_name, w.week_end from (select distinct merchant_name from mf) m, weeks w),
wk as (
  select merchant_name, week_end, sum(orders) as orders, sum(applied) as applied, sum(auto_reject) as auto_reject,
    sum(manual_reject) as manual_reject, sum(shipped) as shipped
  from mf group by merchant_name, week_end
), g as (
  select grid.merchant_name, grid.week_end, coalesce(wk.orders, 0) as orders, coalesce(wk.applied, 0) as applied,
    coalesce(wk.auto_reject, 0) as auto_reject, coalesce(wk.manual_reject, 0) as manual_reject,
    coalesce(wk.shipped, 0) as shipped
  from grid left join wk on wk.merchant_name is not distinct from grid.merchant_name and wk.week_end = grid.week_end
)
select merchant_name, week_end, cast(orders as bigint) as orders, cast(applied as bigint) as applied,
  cast(shipped as bigint) as shipped, cast(applied - auto_reject as bigint) as auto_pass,
  cast(applied - auto_reject - manual_reject as bigint) as risk_pass,
  applied / nullif(orders, 0) as apply_rate, shipped / nullif(applied, 0) as ship_rate,
  shipped / nullif(orders, 0) as order_ship_rate
from g
