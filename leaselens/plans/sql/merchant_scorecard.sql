-- Per merchant over the whole period: volumes, application and shipment rates, and the overdue share of its contracts.
with mf as (
  select merchant_name, sum(orders) as orders, sum(applied) as applied, sum(shipped) as shipped
  from {{merchant_funnel}} group by merchant_name
), od as (
  select order_id, bool_or(coalesce(is_overdue, false)) as any_overdue from {{overdue_days}} group by order_id
), ct as (
  select f.merchant as merchant_name, count(*) as contracts, count(*) filter (where od.any_overdue) as overdue
  from {{_funnel_fact}} f join od on od.order_id = f.order_id group by f.merchant
)
select mf.merchant_name, cast(mf.orders as bigint) as orders, cast(mf.applied as bigint) as applied,
  cast(mf.shipped as bigint) as shipped, mf.applied / nullif(mf.orders, 0) as apply_rate,
  mf.shipped / nullif(mf.applied, 0) as ship_rate, cast(coalesce(ct.contracts, 0) as bigint) as contracts,
  ct.overdue / nullif(ct.contracts, 0) as overdue_rate
from mf left join ct on ct.merchant_name is not distinct from mf.merchant_name
