-- Reasons found in each order's notes, joined in seq order.
with notes as (
  select order_id, count(*) as note_count, string_agg(describes, '' order by seq) as notes_text
  from order_notes group by order_id
), reasons as (
  select order_id, note_count, notes_text,
    case when position('客户申请取消：' in notes_text) > 0 then regexp_replace(split_part(split_part(substr(notes_text, position('客户申请取消：' in notes_text) + length('客户申请取消：')), '$', 1), '客户申请取消：', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') end as cancel_reason,
    case when position('审核不通过：' in notes_text) > 0 then regexp_replace(split_part(split_part(substr(notes_text, position('审核不通过：' in notes_text) + length('审核不通过：')), '$', 1), '审核不通过：', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') end as manual_reason,
    case when position('用户无法联系：' in notes_text) > 0 then regexp_replace(split_part(split_part(substr(notes_text, position('用户无法联系：' in notes_text) + length('用户无法联系：')), '$', 1), '用户无法联系：', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') end as unreachable_reason
  from notes
)
select order_id, cancel_reason, manual_reason, unreachable_reason from reasons
