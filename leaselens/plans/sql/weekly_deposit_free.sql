-- Weekly funnel rates from summed daily counts, with screen-insurance take-up of shipped own orders.
with latest as (
  select * exclude (rn) from (
    select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
), insured as (
  select f.order_date, count(*) as insured
  from {{_funnel_fact}} f join latest l on l.id = f.order_id
  where not f.excluded and f.is_own and f.f_shipped and l.buy_service_product = 1
  group by f.order_date
), daily as (
  select d.*, coalesce(i.insured, 0) as insured
  from (select order_date, sum(orders) as orders, sum(applied) as applied, sum(pre_blocked) as pre_blocked, sum(pre_cancelled) as pre_cancelled, sum(auto_reject) as auto_reject, sum(auto_pass) as auto_pass, sum(manual_reject) as manual_reject, sum(risk_pass) as risk_pass, sum(preship_reject) as preship_reject, sum(cancelled) as cancelled, sum(unreachable) as unreachable, sum(pending) as pending, sum(shipped) as shipped, sum(r_ship) as r_ship from {{funnel}} group by order_date) d left join insured i using (order_date)
), wk as (
  select cast(order_date + ((7 - isodow(order_date)) % 7) * interval 1 day as date) as week_end, sum(orders) as orders, sum(applied) as applied, sum(pre_blocked) as pre_blocked, sum(pre_cancelled) as pre_cancelled, sum(auto_reject) as auto_reject, sum(auto_pass) as auto_pass, sum(manual_reject) as manual_reject, sum(risk_pass) as risk_pass, sum(preship_reject) as preship_reject, sum(cancelled) as cancelled, sum(unreachable) as unreachable, sum(pending) as pending, sum(shipped) as shipped, sum(r_ship) as r_ship, sum(insured) as insured
  from daily group by 1 having count(distinct order_date) = 7
)
select week_end,
  pre_blocked / nullif(orders, 0) as block_rate,
  applied / nullif(orders, 0) as apply_rate,
  auto_reject / nullif(applied, 0) as auto_reject_rate,
  risk_pass / nullif(applied, 0) as risk_pass_rate,
  cancelled / nullif(applied, 0) as cancel_rate,
  unreachable / nullif(applied, 0) as unreachable_rate,
  manual_reject / nullif(applied, 0) as manual_reject_rate,
  preship_reject / nullif(applied, 0) as preship_reject_rate,
  shipped / nullif(applied, 0) as ship_rate,
  shipped / nullif(orders, 0) as order_ship_rate,
  shipped / nullif(auto_pass, 0) as review_conversion,
  (shipped + r_ship) / nullif(applied, 0) as ship_rate_with_recovered, insured / nullif(shipped, 0) as insurance_rate
from wk
