-- Final counts of the order stream: orders and shipped orders per order date and channel, each order in its newest version.
with latest as (
  select * exclude (rn) from (
    select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
)
select cast(l.create_time as date) as order_date, c.channel, count(distinct l.id) as orders,
  count(distinct l.id) filter (where l.status in (2, 3, 4, 5, 6, 8, 15)) as shipped
from latest l join {{channel_attribution}} c on c.order_id = l.id
group by cast(l.create_time as date), c.channel
