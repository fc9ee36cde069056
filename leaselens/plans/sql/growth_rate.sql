-- Day-over-day growth on the date spine; a zero previous value gives a signed infinity.
select channel, order_date, orders,
  case when p is null then null
       when p = 0 then case when orders > 0 then cast('Infinity' as double) else cast('-Infinity' as double) end
       else cast(orders - p as double) / p end as growth
from (select *, lag(orders) over (partition by channel order by order_date) as p from {{date_spine}})
