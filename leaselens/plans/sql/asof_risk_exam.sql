-- Each transferred order's latest exam strictly before its risk decision.
with latest as (
  select * exclude (rn) from (
    select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
), t as (
  select l.id as order_id, r.id_card_num, (select max(update_time) from order_risk o where o.order_id = l.id) as decision_time
  from latest l left join renters r on r.id = l.user_id
  where regexp_replace(l.merchant_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') in ('转单合作商01', '转单合作商02', '转单合作商03', '转单合作商04', '转单合作商05', '转单合作商06', '转单合作商07', '转单合作商08')
), pick as (
  select order_id, seq, time, data from (
    select t.order_id, x.seq, x.time, x.data, row_number() over (partition by t.order_id order by x.time desc, x.seq desc) as rn
    from t join risk_exams x on x.id_card = t.id_card_num and x.time < t.decision_time) where rn = 1
)
select t.order_id, p.seq as exam_seq, p.time as exam_time,
  coalesce(case when json_valid(p.data) then json_extract_string(p.data, '$.status') end = '1', false) as rejected
from t left join pick p on p.order_id = t.order_id
