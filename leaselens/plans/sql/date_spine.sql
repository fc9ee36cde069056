-- Gap-filled daily order counts per channel up to the last order date, padded to sixteen days.
with latest as (
  select * exclude (rn) from (
    select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
), daily as (
  select c.channel, cast(l.create_time as date) as order_date, count(distinct l.id) as orders
  from latest l join {{channel_attribution}} c on c.order_id = l.id
  group by c.channel, cast(l.create_time as date)
), bounds as (
  select max(order_date) as as_of from daily
), spine as (
  select s.channel, cast(unnest(generate_series(least(coalesce(s.first_date, b.as_of - 15), b.as_of - 15), b.as_of,
                                                interval 1 day)) as date) as order_date
  from (select channel, min(order_date) as first_date from daily group by channel) s, bounds b
)
select sp.channel, sp.order_date, cast(coalesce(d.orders, 0) as bigint) as orders
from spine sp left join daily d on d.channel = sp.channel and d.order_date = sp.order_date
