-- Conversion by device in the Zhima channel, among its new goods, and at each merchant.
with latest as (
  select * exclude (rn) from (select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
), lines as (
  select order_id, arg_min({'n': product_name, 's': seq}, seq) as l from order_lines group by order_id
), goods as (
  select lines.order_id, l.n as product_name, a.storage,
    case when regexp_matches(regexp_replace(l.n, '[\s\pZ]', '', 'g'), 'iPhone\d+')
         then regexp_extract(regexp_replace(l.n, '[\s\pZ]', '', 'g'), 'iPhone\d+(ProMax|Pro|Max)?') end as device_model
  from lines left join {{sku_attributes}} a on a.seq = l.s and a.order_id = lines.order_id
), fact as (
  select f.*, regexp_replace(o.merchant_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') as merchant_trimmed, g.product_name, g.device_model, g.device_model || '_' || g.storage as device
  from {{_funnel_fact}} f join latest o on o.id = f.order_id left join goods g on g.order_id = f.order_id
), sections as (
  select 'zhima' as section, cast(null as varchar) as merchant_name, device as product, is_own as counted, * from fact where not excluded and channel = '芝麻租物'
  union all by name
  select 'zhima_new' as section, cast(null as varchar) as merchant_name, device as product, is_own as counted, * from fact
  where not excluded and channel = '芝麻租物' and contains(product_name, '全新')
  union all by name
  select 'merchant' as section, merchant_trimmed as merchant_name, device_model as product, true as counted, * from fact
), g as (
  select section, merchant_name, product, count(*) as orders, count(*) filter (where f_applied) as applied,
    count(*) filter (where counted and review_state = 'pre_blocked') as pre_blocked, count(*) filter (where counted and f_auto_reject) as auto_reject,
    count(*) filter (where counted and review_state = 'manual_reject') as manual_reject, count(*) filter (where counted and review_state = 'cancelled') as cancelled,
    count(*) filter (where counted and review_state = 'unreachable') as unreachable, count(*) filter (where counted and review_state = 'preship_reject') as preship_reject,
    count(*) filter (where counted and review_state = 'pending') as pending, count(*) filter (where counted and f_shipped) as shipped
  from sections where product is not null group by all having count(*) filter (where counted) > 0
)
select section, merchant_name, product, orders, applied, pre_blocked, auto_reject,
  case when section = 'merchant' then applied else applied - auto_reject end as auto_pass, manual_reject, applied - auto_reject - manual_reject as risk_pass,
  cancelled, unreachable, preship_reject, pending, shipped, pre_blocked / nullif(orders, 0) as block_rate, applied / nullif(orders, 0) as apply_rate,
  auto_reject / nullif(applied, 0) as auto_reject_rate, (applied - auto_reject - manual_reject) / nullif(applied, 0) as risk_pass_rate,
  cancelled / nullif(applied, 0) as cancel_rate, manual_reject / nullif(applied, 0) as manual_reject_rate, shipped / nullif(applied, 0) as ship_rate,
  shipped / nullif(orders, 0) as order_ship_rate
from g
