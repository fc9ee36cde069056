-- Transferred orders whose as-of exam did not reject them (no exam counts as not rejected).
with latest as (
  select * exclude (rn) from (
    select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
)
select a.order_id, regexp_replace(l.merchant_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') as merchant_name
from {{asof_risk_exam}} a join latest l on l.id = a.order_id
where not a.rejected
