-- Weekly review-exempt shares over complete Sunday-ending weeks.
with wk as (
  select cast(order_date + ((7 - isodow(order_date)) % 7) * interval 1 day as date) as week_end, sum(applied_all) as applied_all, sum(applied_exempt) as applied_exempt,
    sum(shipped_all) as shipped_all, sum(shipped_exempt) as shipped_exempt,
    sum(zm_applied_all) as zm_applied_all, sum(zm_applied_exempt) as zm_applied_exempt,
    sum(zm_shipped_all) as zm_shipped_all, sum(zm_shipped_exempt) as zm_shipped_exempt
  from {{review_exempt_daily}} group by 1 having count(distinct order_date) = 7
)
select week_end, applied_exempt / nullif(applied_all, 0) as applied_share,
  shipped_exempt / nullif(shipped_all, 0) as shipped_share,
  zm_applied_exempt / nullif(zm_applied_all, 0) as zm_applied_share,
  zm_shipped_exempt / nullif(zm_shipped_all, 0) as zm_shipped_share,
  shipped_exempt / nullif(applied_exempt, 0) as exempt_conversion
from wk
