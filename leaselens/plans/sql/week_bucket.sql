-- Sunday week end of every order date.
select distinct cast(create_time as date) as order_date,
  cast(cast(create_time as date) + ((7 - isodow(cast(create_time as date))) % 7) * interval 1 day as date) as week_end
from rental_orders where create_time is not null
