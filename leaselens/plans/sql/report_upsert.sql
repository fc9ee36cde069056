-- The running daily report after its refreshes: distinct orders per order date.
select cast(create_time as date) as order_date, count(distinct id) as orders
from rental_orders where create_time is not null group by 1
