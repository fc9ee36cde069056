-- Fulfilled orders joined down to their instalments.
with latest as (
  select * exclude (rn) from (select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
), lines as (
  select order_id, arg_min({'s': seq, 'n': product_name, 'm': new_actual_money}, seq) as l from order_lines group by order_id
), notes as (
  select order_id, list(describes order by seq) as notes from order_notes group by order_id
), pay as (
  select order_id, pay_type from (select *, row_number() over (partition by order_id order by pay_time, seq) as rn from order_payments) where rn = 1
)
select o.id as order_id, order_number, cast(create_time as date) as order_date, o.status, d.status_label, merchant_name, activity_name, o.user_id,
  true_name, id_card_num, mobile,
  case when regexp_matches(regexp_replace(l.n, '[\s\pZ]', '', 'g'), 'iPhone\d+')
       then regexp_extract(regexp_replace(l.n, '[\s\pZ]', '', 'g'), 'iPhone\d+(ProMax|Pro|Max)?') end as device_model,
  a.colour, a.storage, go_express_date, go_express_number, delivery_detail_address, all_money, all_rental, l.m as new_actual_money,
  buy_service_product, d.buyout_date, notes.notes, f.first_overdue_due, i.sort, i.status as instalment_status, i.refund_date, i.money,
  i.reality_refund_date, i.real_pay_money, pay.pay_type, t.days_late, s.state, s.discount
from latest o left join renters r on r.id = o.user_id
left join {{decode_codes}} d on d.order_id = o.id
left join lines on lines.order_id = o.id left join {{sku_attributes}} a on a.seq = l.s
left join notes on notes.order_id = o.id left join pay on pay.order_id = o.id
left join {{first_overdue_date}} f on f.order_id = o.id
left join {{instalment_dedup}} i on i.order_id = o.id
left join {{overdue_days}} t on t.order_id = o.id and t.sort = i.sort
left join {{instalment_status}} s on s.order_id = o.id and s.sort = i.sort
where o.status in (2, 3, 4, 5, 6, 8, 15)
