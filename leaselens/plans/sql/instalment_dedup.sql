-- One schedule row per order and period.
select * exclude (rn) from (
  select *, row_number() over (partition by order_id, sort order by refund_date desc nulls last, seq desc) as rn from instalments)
where rn = 1
