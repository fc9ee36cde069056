-- Newest platform verdict of each order.
select order_id, seq, time, cast(time as date) as verdict_date,
  case when json_valid(result) then json_extract_string(result, '$.status') end as status
from (select *, row_number() over (partition by order_id order by time desc, seq desc) as rn from platform_verdicts)
where rn = 1
