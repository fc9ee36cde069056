-- Calendar parts of the creation time of each order's latest version.
select id as order_id, cast(create_time as date) as order_date, cast(month(create_time) as integer) as month,
  strftime(create_time, '%Y-%m') as year_month, cast(year(create_time) as integer) as year,
  cast(hour(create_time) as integer) as hour
from (select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
