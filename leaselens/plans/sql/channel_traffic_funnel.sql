-- The Jingdong channel's daily funnel with the visitors of the source scenes its orders came from.
with traffic as (
  select distinct scene, cast(day as date) as order_date,
    case when uv_count = 0 then new_uv_count else uv_count end as uv
  from channel_traffic
), o as (
  select f.order_id, f.order_date, f.scene_raw as scene, t.uv
  from {{_funnel_fact}} f left join traffic t on t.scene = f.scene_raw and t.order_date = f.order_date
  where not f.excluded and f.channel = '京东渠道'
), per_day as (
  select order_date, count(uv) as uv from o group by order_date
), per_scene as (
  select order_date, sum(uv) as uv_total from (select distinct order_date, scene, uv from o where uv is not null) group by order_date
)
select f.order_date, f.orders, f.applied, f.shipped, f.ship_rate, d.uv, cast(s.uv_total as bigint) as uv_total
from {{funnel}} f left join per_day d on d.order_date = f.order_date left join per_scene s on s.order_date = f.order_date
where f.channel = '京东渠道'
