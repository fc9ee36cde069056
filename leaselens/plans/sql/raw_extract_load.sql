-- Rows read, quarantined (NULL identifier or invalid JSON text) and loaded per raw extract.
with c as (
select 'rental_orders' as table_name, count(*) as rows_read,
  count(*) filter (where id is null) as rows_quarantined
from rental_orders
union all
select 'renters' as table_name, count(*) as rows_read,
  count(*) filter (where id is null) as rows_quarantined
from renters
union all
select 'order_lines' as table_name, count(*) as rows_read,
  count(*) filter (where seq is null or order_id is null or (sku_attributes is not null and not json_valid(sku_attributes))) as rows_quarantined
from order_lines
union all
select 'order_risk' as table_name, count(*) as rows_read,
  count(*) filter (where order_id is null or (decision_result is not null and not json_valid(decision_result)) or (risk is not null and not json_valid(risk))) as rows_quarantined
from order_risk
union all
select 'order_notes' as table_name, count(*) as rows_read,
  count(*) filter (where seq is null or order_id is null) as rows_quarantined
from order_notes
union all
select 'risk_exams' as table_name, count(*) as rows_read,
  count(*) filter (where seq is null or (data is not null and not json_valid(data))) as rows_quarantined
from risk_exams
union all
select 'auto_verdicts' as table_name, count(*) as rows_read,
  count(*) filter (where seq is null or (data is not null and not json_valid(data))) as rows_quarantined
from auto_verdicts
union all
select 'platform_verdicts' as table_name, count(*) as rows_read,
  count(*) filter (where seq is null or order_id is null or (result is not null and not json_valid(result))) as rows_quarantined
from platform_verdicts
union all
select 'instalments' as table_name, count(*) as rows_read,
  count(*) filter (where seq is null or order_id is null) as rows_quarantined
from instalments
union all
select 'order_payments' as table_name, count(*) as rows_read,
  count(*) filter (where seq is null or order_id is null) as rows_quarantined
from order_payments
union all
select 'transfers' as table_name, count(*) as rows_read,
  count(*) filter (where seq is null or order_id is null) as rows_quarantined
from transfers
union all
select 'channel_traffic' as table_name, count(*) as rows_read,
  count(*) filter (where scene is null or day is null) as rows_quarantined
from channel_traffic
)
select table_name, rows_read, rows_quarantined, rows_read - rows_quarantined as rows_loaded from c
