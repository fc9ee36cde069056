-- Funnel per trimmed merchant and day over all of the merchant's kept orders, no transfer terms.
with g as (
  select merchant as merchant_name, order_date, count(*) as orders, count(*) filter (where f_applied) as applied,
    count(*) filter (where review_state = 'pre_blocked') as pre_blocked,
    count(*) filter (where f_auto_reject) as auto_reject,
    count(*) filter (where review_state = 'manual_reject') as manual_reject,
    count(*) filter (where f_shipped) as shipped
  from {{_funnel_fact}} group by merchant, order_date
)
select merchant_name, order_date, orders, applied, pre_blocked, auto_reject, manual_reject, shipped,
  applied as auto_pass, applied - auto_reject - manual_reject as risk_pass,
  applied / nullif(orders, 0) as apply_rate, shipped / nullif(applied, 0) as ship_rate,
  shipped / nullif(orders, 0) as order_ship_rate
from g
