-- Kept orders of the funnels with stage, ownership and recovery flags and their transfer class.
with latest as (
  select * exclude (rn) from (
    select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
),
attributed as (
  select *, case
    when (coalesce(channel_type_id in (2, 3, 80), false) and coalesce(order_type = 'ZFB_ORDER', false)) or coalesce(order_method = 1, false) then '芝麻租物'
    when order_type = 'DY_ORDER' then '抖音渠道'
    when channel_type_id in (48, 81) and order_type = 'ZFB_ORDER' and not contains(s, '灯火联投测试') then '搜索渠道'
    when channel_type_id in (48, 81) and order_type is not null and order_type not in ('ZFB_ORDER', 'WEIBO_ORDER') then s || order_type
    when order_type = 'JD_ORDER' then '京东渠道'
    when order_type = 'WEIBO_ORDER' then '新浪微博'
    when contains(s, '支付宝直播') or coalesce(contains(activity_name, '支付宝直播'), false) then '支付宝直播'
    when contains(s, '直播') then 'CPS直播'
    when contains(s, '繁星') then '繁星'
    when coalesce(contains(activity_name, '生活号'), false) then '生活号'
    when coalesce(contains(activity_name, '群'), false) then '支付宝社群'
    else s end as attr_channel
  from (select *, coalesce(channel, '未知渠道') as s from latest)
),
notes as (
  select order_id, count(*) as note_count, string_agg(describes, '' order by seq) as notes_text
  from order_notes group by order_id
), reasons as (
  select order_id, note_count, notes_text,
    case when position('客户申请取消：' in notes_text) > 0 then regexp_replace(split_part(split_part(substr(notes_text, position('客户申请取消：' in notes_text) + length('客户申请取消：')), '$', 1), '客户申请取消：', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') end as cancel_reason,
    case when position('审核不通过：' in notes_text) > 0 then regexp_replace(split_part(split_part(substr(notes_text, position('审核不通过：' in notes_text) + length('审核不通过：')), '$', 1), '审核不通过：', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') end as manual_reason,
    case when position('用户无法联系：' in notes_text) > 0 then regexp_replace(split_part(split_part(substr(notes_text, position('用户无法联系：' in notes_text) + length('用户无法联系：')), '$', 1), '用户无法联系：', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') end as unreachable_reason
  from notes
),
risk1 as (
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
),
scoped as (
  select a.*, r.true_name, r.id_card_num, r.mobile from attributed a join renters r on a.user_id = r.id
  where a.user_mobile is not null and coalesce(a.activity_type <> 4, true)
    and a.status in (1, 2, 3, 4, 5, 6, 7, 8, 10, 11, 12, 13, 15, 9999)
    and r.true_name is not null and r.true_name not in ('内测员甲', '内测员乙', '内测员丙', '运营测试号', '质检专员') and r.id_card_num is not null
    and a.id in (select order_id from order_lines where sku_attributes is not null)
    and a.id not in (select order_id from order_notes where contains(describes, '刷单'))
), kept as (
  select * exclude (rn, prio) from (
    select *, row_number() over (
      partition by true_name, user_mobile, id_card_num, cast(create_time as date)
      order by case when prio is null then 1 else 0 end desc, prio desc nulls last, id desc) as rn
    from (select *, case status when 13 then 1 when 1 then 2 when 10 then 3 when 12 then 4 when 2 then 5
                     when 3 then 6 when 4 then 7 when 8 then 8 end as prio from scoped)) where rn = 1
),
av as (
  select trace_id, status_r from (
    select trace_id, case when json_valid(data) then json_extract_string(data, '$.status') end as status_r,
      row_number() over (partition by trace_id order by time desc, seq desc) as rn
    from auto_verdicts where trace_id is not null) where rn = 1
), ex as (
  select trace_id, status_re from (
    select risk_trace_id as trace_id, case when json_valid(data) then json_extract_string(data, '$.status') end as status_re,
      row_number() over (partition by risk_trace_id order by time desc, seq desc) as rn
    from risk_exams where risk_trace_id is not null) where rn = 1
), pv as (
  select order_id, vd, status_p from (
    select order_id, cast(time as date) as vd, case when json_valid(result) then json_extract_string(result, '$.status') end as status_p,
      row_number() over (partition by order_id order by time desc, seq desc) as rn
    from platform_verdicts) where rn = 1
),
enriched as (
  select k.id as order_id, k.user_id, k.create_time, cast(k.create_time as date) as order_date, k.status,
    k.attr_channel as channel, k.id_card_num, regexp_replace(k.merchant_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') as merchant, k.scene_raw,
    rk.decision_time, rk.trace_id, rk.rejected, rk.result, rk.tips, rk.qvt_result, rk.qvt_risk, rk.is_vip, rk.status_result,
    n.cancel_reason, n.manual_reason, n.unreachable_reason, av.status_r, ex.status_re,
    case when pv.vd = cast(k.create_time as date) then pv.status_p end as status_ra
  from (select *, channel as scene_raw from kept) k
  left join risk rk on rk.order_id = k.id
  left join reasons n on n.order_id = k.id
  left join av on av.trace_id = rk.trace_id
  left join ex on ex.trace_id = rk.trace_id
  left join pv on pv.order_id = k.id
), staged as (
  select *, case
    when status in (1, 13) and (coalesce(contains(result, 'id_card不得为空') or contains(result, 'mobile校验不通过')
         or contains(result, 'name校验不通过') or contains(result, '年龄超过49岁或低于18岁'), false)
         or coalesce(result in ('风控未通过', '黑名单用户'), false)) then 'pre_blocked'
    when status in (1, 13) and rejected is null then 'not_applied'
    when status in (1, 13) then 'pre_cancelled'
    when status_r = '1' then 'auto_reject'
    when status_re = '1' or status_ra = '1' then 'preship_reject'
    when manual_reason is not null and status = 10 then 'manual_reject'
    when coalesce(cancel_reason <> '', false) then 'cancelled'
    when coalesce(unreachable_reason <> '', false) then 'unreachable'
    when status = 12 then 'pending'
    when status in (2, 3, 4, 8) then 'shipped'
    else 'status_' || cast(status as varchar) end as review_state,
    coalesce(merchant in ('三方联营商户A', '三方联营商户B', '三方联营商户C', '三方联营商户D', '三方联营商户E', '三方联营商户F', '三方联营商户G', '三方联营商户H', '三方联营商户I', '三方联营商户J', '三方联营商户K', '三方联营商户L', '三方联营商户M', '三方联营商户N', '三方联营商户O', '三方联营商户P', '三方联营商户Q', '三方联营商户R', '三方联营商户S', '三方联营商户T'), false) as excluded,
    coalesce(merchant in ('转单合作商01', '转单合作商02', '转单合作商03', '转单合作商04', '转单合作商05', '转单合作商06', '转单合作商07', '转单合作商08'), false) as transferred
  from enriched
), flagged as (
  select *,
    status not in (1, 13) as f_applied,
    status in (2, 3, 4, 5, 6, 8, 15) and review_state not in ('manual_reject', 'cancelled', 'unreachable', 'pending') as f_shipped,
    not transferred and coalesce(contains(tips, '策略241205') or contains(tips, '策略241212') or contains(tips, '命中自有模型回捞策略')
      or contains(tips, '回捞策略250330命中') or contains(tips, '联合拒量订单') or contains(tips, '支付宝联合运营'), false) as recovered
  from staged
), fact as (
  select *,
    not excluded and not transferred and not recovered as is_own,
    review_state = 'auto_reject' and not f_shipped as f_auto_reject
  from flagged
), exam_pick as (
  select order_id, data from (
    select t.order_id, x.data, row_number() over (partition by t.order_id order by x.time desc, x.seq desc) as rn
    from fact t join risk_exams x on x.id_card = t.id_card_num and x.time < t.decision_time
    where t.transferred and not t.excluded) where rn = 1
), tr_reason as (
  select order_id, reason from (select *, row_number() over (partition by order_id order by seq desc) as rn from transfers) where rn = 1
), tclass as (
  select t.order_id, t.order_date, t.channel,
    coalesce(case when json_valid(p.data) then json_extract_string(p.data, '$.status') end = '1', false) as rejected_exam,
    coalesce(regexp_replace(r.reason, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') = '系统风控拒绝转移', false) as auto_reason
  from fact t left join exam_pick p on p.order_id = t.order_id left join tr_reason r on r.order_id = t.order_id
  where t.transferred and not t.excluded
)
select f.*, t.rejected_exam, t.auto_reason
from fact f left join tclass t on t.order_id = f.order_id
