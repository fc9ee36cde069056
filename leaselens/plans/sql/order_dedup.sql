-- Scoped orders, one per person and day by status priority.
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
), scoped as (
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
)
select id as order_id, user_id, cast(create_time as date) as order_date, status from kept
