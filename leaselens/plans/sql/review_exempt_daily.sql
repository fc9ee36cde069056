-- Applied and shipped orders per day, all and review-exempt (VIP with status 0), overall and in the Zhima channel.
with f as (
  select *, coalesce(is_vip = '1' and status_result = '0', false) as exempt, coalesce(channel = '芝麻租物', false) as zm
  from {{_funnel_fact}} where not excluded
)
select order_date,
  count(*) filter (where f_applied) as applied_all,
  count(*) filter (where f_applied and exempt) as applied_exempt,
  count(*) filter (where f_shipped) as shipped_all,
  count(*) filter (where f_shipped and exempt) as shipped_exempt,
  count(*) filter (where zm and f_applied) as zm_applied_all,
  count(*) filter (where zm and f_applied and exempt) as zm_applied_exempt,
  count(*) filter (where zm and f_shipped) as zm_shipped_all,
  count(*) filter (where zm and f_shipped and exempt) as zm_shipped_exempt
from f group by order_date
