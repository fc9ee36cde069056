-- Funnel per product (device model of the first line + '_' + its storage); later stages over own orders.
with fl as (
  select order_id, product_name, sku_attributes from (
    select *, row_number() over (partition by order_id order by seq) as rn from order_lines) where rn = 1
), lp as (
  select order_id,
    case when regexp_matches(regexp_replace(product_name, '[\s\pZ]', '', 'g'), 'iPhone\d+')
         then regexp_extract(regexp_replace(product_name, '[\s\pZ]', '', 'g'), 'iPhone\d+(ProMax|Pro|Max)?') end
    || '_' ||
    list_filter(case when json_valid(sku_attributes) then from_json(sku_attributes, '[{"key":"VARCHAR","value":"VARCHAR"}]') end,
                lambda e: e.key = '内存')[1].value as product
  from fl
), g as (
  select l.product, count(*) as orders, count(*) filter (where f.f_applied) as applied,
    count(*) filter (where f.is_own and f.review_state = 'pre_blocked') as pre_blocked,
    count(*) filter (where f.is_own and f.f_auto_reject) as auto_reject,
    count(*) filter (where f.is_own and f.review_state = 'manual_reject') as manual_reject,
    count(*) filter (where f.is_own and f.f_shipped) as shipped
  from {{_funnel_fact}} f join lp l on l.order_id = f.order_id
  where not f.excluded and l.product is not null
  group by l.product
)
select product, orders, applied, pre_blocked, auto_reject, manual_reject, shipped,
  applied - auto_reject as auto_pass, applied - auto_reject - manual_reject as risk_pass,
  pre_blocked / nullif(orders, 0) as block_rate, applied / nullif(orders, 0) as apply_rate,
  auto_reject / nullif(applied, 0) as auto_reject_rate,
  (applied - auto_reject - manual_reject) / nullif(applied, 0) as risk_pass_rate,
  manual_reject / nullif(applied, 0) as manual_reject_rate, shipped / nullif(applied, 0) as ship_rate,
  shipped / nullif(orders, 0) as order_ship_rate
from g
