-- Colour, storage and term of each order line.
with parsed as (
  select seq, order_id, case when json_valid(sku_attributes) then from_json(sku_attributes, '[{"key":"VARCHAR","value":"VARCHAR"}]') end as kv
  from order_lines
)
select seq, order_id,
  list_filter(kv, lambda e: e.key = '颜色')[1].value as colour,
  list_filter(kv, lambda e: e.key = '内存')[1].value as storage,
  list_filter(kv, lambda e: e.key = '租赁时长')[1].value as term
from parsed
