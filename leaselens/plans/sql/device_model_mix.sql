-- Order lines by device model, storage and second-hand condition.
with lines as (
  select order_id,
    case when regexp_matches(regexp_replace(product_name, '[\s\pZ]', '', 'g'), 'iPhone\d+')
         then regexp_extract(regexp_replace(product_name, '[\s\pZ]', '', 'g'), 'iPhone\d+(ProMax|Pro|Max)?') end as device_model,
    list_filter(case when json_valid(sku_attributes) then from_json(sku_attributes, '[{"key":"VARCHAR","value":"VARCHAR"}]') end,
                lambda e: e.key = '内存')[1].value as storage,
    coalesce(contains(product_name, '99新') or contains(product_name, '95新') or contains(product_name, '准新')
             or contains(product_name, '90新'), false) as second_hand
  from order_lines
)
select device_model, storage, second_hand, count(*) as lines, count(distinct order_id) as orders
from lines group by device_model, storage, second_hand
