-- People per day whose pre-authorisation froze an amount with a trade number, beside those who started one.
with latest as (
  select * exclude (rn) from (
    select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
), ok as (
  select distinct order_id from order_payments
  where pay_type = 'ZFBYSQ' and total_freeze_fund_amount > 0 and trade_no is not null and trade_no <> '' and status in (2, 5)
), s as (
  select cast(l.create_time as date) as order_date,
    count(distinct r.id_card_num) + max(case when r.id_card_num is null then 1 else 0 end) as succeeded
  from latest l left join renters r on r.id = l.user_id
  where l.id in (select order_id from ok)
  group by 1
)
select p.order_date, p.people as started, s.succeeded, s.succeeded / p.people as success_rate
from {{preauth_started}} p left join s on s.order_date = p.order_date
