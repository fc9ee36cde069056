-- Weekly buyout margin and rent-to-deposit ratio of shipped own orders with a positive cost, Jingdong and Alipay segments.
with latest as (
  select * exclude (rn) from (
    select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
), fl as (
  select order_id, new_actual_money from (
    select *, row_number() over (partition by order_id order by seq) as rn from order_lines) where rn = 1
), o as (
  select f.order_date, f.channel, l.order_type, l.purchase_amount, l.all_rental, l.all_deposit, fl.new_actual_money
  from {{_funnel_fact}} f join latest l on l.id = f.order_id left join fl on fl.order_id = f.order_id
  where f.is_own and f.f_shipped and l.purchase_amount > 0
), seg as (
  select 'jd' as segment, * from o where channel = '京东渠道'
  union all
  select 'zfb' as segment, * from o where order_type = 'ZFB_ORDER'
), daily as (
  select segment, order_date, count(*) as orders, sum(new_actual_money) as buyout, sum(purchase_amount) as cost,
    avg(cast(all_rental as double)) as mean_rent, avg(cast(all_deposit as double)) as mean_deposit
  from seg group by segment, order_date
), wk as (
  select segment, cast(order_date + ((7 - isodow(order_date)) % 7) * interval 1 day as date) as week_end,
    sum(orders) as orders, sum(buyout) as buyout, sum(cost) as cost,
    sum(mean_rent) as sum_rent, sum(mean_deposit) as sum_deposit
  from daily group by 1, 2 having count(distinct order_date) = 7
)
select segment, week_end, cast(orders as bigint) as orders, cast(buyout as decimal(38, 2)) as buyout,
  cast(cost as decimal(38, 2)) as cost, cast(buyout - cost as double) / nullif(cast(cost as double), 0) as margin,
  sum_rent as sum_daily_mean_rent, sum_deposit as sum_daily_mean_deposit, sum_rent / nullif(sum_deposit, 0) as rent_ratio
from wk
