-- Fields of each order's latest risk decision.
with risk1 as (
  select * exclude (rn) from (
    select *, row_number() over (partition by order_id order by update_time desc, decision_result desc nulls last, risk desc nulls last) as rn
    from order_risk) where rn = 1
), risk as (
  select order_id, update_time as decision_time,
    case when json_valid(decision_result) then json_extract_string(decision_result, '$.traceid') end as trace_id,
    case when json_valid(decision_result) then array_to_string(from_json(json_extract(decision_result, '$.rejected'), '["VARCHAR"]'), ',') end as rejected,
    case when json_valid(decision_result) then json_extract_string(decision_result, '$.result') end as result,
    case when json_valid(decision_result) then json_extract_string(decision_result, '$.tips') end as tips,
    case when json_valid(decision_result) then json_extract_string(decision_result, '$.queue_verify_type') end as qvt_result,
    case when json_valid(risk) then json_extract_string(risk, '$.is_vip') end as is_vip,
    case when json_valid(risk) then json_extract_string(risk, '$.status') end as status_result,
    case when json_valid(risk) then json_extract_string(risk, '$.queue_verify_type') end as qvt_risk
  from risk1
)
select order_id, trace_id, rejected, result, tips, qvt_result, is_vip, status_result, qvt_risk from risk
