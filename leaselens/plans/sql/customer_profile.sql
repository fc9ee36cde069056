-- Age at order time and gender from the id number.
with latest as (
  select * exclude (rn) from (
    select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
), j as (
  select l.id, l.create_time, r.id_card_num as c,
    case when length(r.id_card_num) = 18 and regexp_matches(r.id_card_num, '^[0-9]{17}')
      then try_strptime(substr(r.id_card_num, 7, 8), '%Y%m%d') end as born
  from latest l left join renters r on r.id = l.user_id
)
select id as order_id,
  cast(year(create_time) - year(born) - case when month(create_time) < month(born)
    or (month(create_time) = month(born) and day(create_time) < day(born)) then 1 else 0 end as integer) as age,
  case when regexp_matches(substr(c, length(c) - 1, 1), '^[0-9]$') then
    case when cast(substr(c, length(c) - 1, 1) as integer) % 2 = 1 then '男' else '女' end end as gender
from j
