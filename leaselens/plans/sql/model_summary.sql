-- Count, mean rent and mean deposit per device model of shipped own Jingdong orders with a positive cost.
with latest as (
  select * exclude (rn) from (
    select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
), fl as (
  select order_id,
    case when regexp_matches(regexp_replace(product_name, '[\s\pZ]', '', 'g'), 'iPhone\d+')
         then regexp_extract(regexp_replace(product_name, '[\s\pZ]', '', 'g'), 'iPhone\d+(ProMax|Pro|Max)?') end as device_model
  from (select *, row_number() over (partition by order_id order by seq) as rn from order_lines) where rn = 1
)
select fl.device_model, count(*) as orders, avg(cast(l.all_rental as double)) as mean_rent,
  avg(cast(l.all_deposit as double)) as mean_deposit
from {{_funnel_fact}} f join latest l on l.id = f.order_id left join fl on fl.order_id = f.order_id
where f.is_own and f.f_shipped and f.channel = '京东渠道' and l.purchase_amount > 0
group by fl.device_model
