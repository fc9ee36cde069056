-- Attributed channel of each order's latest version.
with latest as (
  select * exclude (rn) from (
    select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
), attributed as (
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
)
select id as order_id, attr_channel as channel from attributed
