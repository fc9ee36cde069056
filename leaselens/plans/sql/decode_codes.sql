-- Status and buyout labels of each order's latest version.
with latest as (
  select * exclude (rn) from (
    select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
)
select id as order_id,
  case status when 13 then '订单取消' when 1 then '待支付' when 10 then '已退款' when 12 then '待审核' when 2 then '待发货'
    when 3 then '待收货' when 4 then '租赁中' when 8 then '已完成' when 5 then '待归还' when 6 then '待商家收货'
    when 15 then '检测中' when 7 then '退押中' when 11 then '待退押金' when 9999 then '逾期订单' end as status_label,
  case when has_actual = 1 then '已买断' end as buyout_label,
  case when has_actual = 1 then cast(update_time as date) end as buyout_date
from latest
