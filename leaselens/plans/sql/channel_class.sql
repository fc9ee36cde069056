-- Coarse channel class of each order's latest version.
with latest as (
  select * exclude (rn) from (
    select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
)
select id as order_id, case
  when coalesce(contains(activity_name, '租物') or contains(activity_name, '芝麻'), false)
       or coalesce(contains(channel, '租物') or contains(channel, '芝麻'), false) then '芝麻租物'
  when coalesce(contains(activity_name, '抖音'), false) then '抖音渠道'
  when coalesce(contains(channel, '搜索'), false) then '搜索渠道'
  else '其他渠道' end as channel_class
from latest
