-- Every real order's latest version with its renter, first line, notes, risk decision and transfer reason.
with latest as (
  select * exclude (rn) from (select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
), lines as (
  select order_id, arg_min({'n': product_name, 's': sku_attributes, 'm': new_actual_money}, seq) as l
  from order_lines group by order_id
), notes as (
  select order_id, list(describes order by seq) as notes from order_notes group by order_id
), decided as (
  select order_id, max(update_time) as risk_time from order_risk group by order_id
), moved as (
  select order_id, arg_max({'r': reason}, seq).r as transfer_reason from transfers group by order_id
)
select o.id as order_id, order_number, create_time, cast(create_time as date) as order_date, status, d.status_label, o.user_id, user_mobile,
  r.true_name, r.id_card_num, channel, channel_type_id, activity_id, activity_name, activity_type, merchant_id, merchant_name, order_method,
  order_type, purchase_amount, all_deposit, all_rental, l.n as product_name, l.s as sku_attributes, l.m as new_actual_money,
  case when regexp_matches(regexp_replace(l.n, '[\s\pZ]', '', 'g'), 'iPhone\d+')
       then regexp_extract(regexp_replace(l.n, '[\s\pZ]', '', 'g'), 'iPhone\d+(ProMax|Pro|Max)?') end as device_model,
  notes.notes, k.trace_id, k.rejected, k.result, k.tips, k.qvt_result, k.is_vip, k.status_result, k.qvt_risk, risk_time, transfer_reason
from latest o join renters r on r.id = o.user_id
left join {{decode_codes}} d on d.order_id = o.id
left join lines on lines.order_id = o.id left join notes on notes.order_id = o.id
left join {{risk_json_fields}} k on k.order_id = o.id left join decided on decided.order_id = o.id left join moved on moved.order_id = o.id
where user_mobile is not null and coalesce(activity_type <> 4, true)
  and r.true_name is not null and r.true_name not in ('内测员甲', '内测员乙', '内测员丙', '运营测试号', '质检专员')
