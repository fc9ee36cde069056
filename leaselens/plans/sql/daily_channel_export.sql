-- Douyin orders of the business day (18:00 the day before to 18:00, both included) holding the channel's newest order.
with latest as (
  select * exclude (rn) from (
    select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
), dy as (
  select l.* from latest l join {{channel_attribution}} c on c.order_id = l.id where c.channel = '抖音渠道'
), d as (
  select case when cast(max(create_time) as time) > time '18:00:00' then cast(max(create_time) as date) + 1
              else cast(max(create_time) as date) end as day
  from dy
), picked as (
  select * from (
    select w.*, r.true_name, r.mobile,
      row_number() over (partition by r.id_card_num, w.create_time order by w.id) as rn
    from dy w join d on w.create_time between cast(d.day - 1 as timestamp) + interval 18 hour
                                          and cast(d.day as timestamp) + interval 18 hour
    left join renters r on r.id = w.user_id) where rn = 1
), fl as (
  select order_id, list_filter(case when json_valid(sku_attributes) then from_json(sku_attributes, '[{"key":"VARCHAR","value":"VARCHAR"}]') end,
                               lambda e: e.key = '租赁时长')[1].value as term
  from (select *, row_number() over (partition by order_id order by seq) as rn from order_lines) where rn = 1
), rent as (
  select order_id, sum(coalesce(real_pay_money, 0)) as paid, max(case when sort = 1 then money end) as first_rent
  from {{instalment_dedup}} group by order_id
), notes as (
  select order_id, string_agg(describes, ';' order by seq) as notes from order_notes where describes is not null group by order_id
)
select p.id as order_id, p.order_number, p.create_time, f.term, p.all_rental as total_rent,
  cast(coalesce(r.first_rent, 0) as decimal(18, 2)) as first_rent, cast(coalesce(r.paid, 0) as decimal(18, 2)) as paid_rent,
  p.status, p.true_name, p.mobile,
  p.delivery_province_name || p.delivery_city_name || p.delivery_county_name || p.delivery_detail_address as address,
  n.notes
from picked p left join fl f on f.order_id = p.id left join rent r on r.order_id = p.id left join notes n on n.order_id = p.id
