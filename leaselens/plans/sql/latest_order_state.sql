-- Final state of the order-version stream: the newest version of every order.
select id, order_number, create_time, update_time, status, user_id, merchant_id, order_type, all_rental from (
  select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
