-- People per day who started a credit pre-authorisation.
with latest as (
  select * exclude (rn) from (
    select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
), risk1 as (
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
select cast(l.create_time as date) as order_date,
  count(distinct r.id_card_num) + max(case when r.id_card_num is null then 1 else 0 end) as people
from latest l left join renters r on r.id = l.user_id left join risk k on k.order_id = l.id
where l.id in (select order_id from order_payments where pay_type = 'ZFBYSQ')
  and not coalesce(l.status in (1, 13) and (coalesce(contains(k.result, 'id_card不得为空') or contains(k.result, 'mobile校验不通过')
         or contains(k.result, 'name校验不通过') or contains(k.result, '年龄超过49岁或低于18岁'), false)
         or coalesce(k.result in ('风控未通过', '黑名单用户'), false)), false)
group by 1
