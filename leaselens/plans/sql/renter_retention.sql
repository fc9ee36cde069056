-- People of each month's new customers who order and rent again in the months after.
with latest as (
  select * exclude (rn) from (select *, row_number() over (partition by id order by update_time desc) as rn from rental_orders) where rn = 1
), placed as (
  select c.cluster_id as person, date_trunc('month', o.create_time) as month, o.status in (2, 3, 4, 5, 6, 8, 15) as rented, coalesce(o.all_rental, 0) as rent
  from {{order_dedup}} k join latest o on o.id = k.order_id join {{identity_clusters}} c on c.id = k.user_id
), people as (
  select person, min(month) as cohort from placed group by person
), grid as (
  select cohort, count(*) as people, unnest(range(cast(date_diff('month', cohort, (select max(month) from placed)) as bigint) + 1)) as since from people group by cohort
), active as (
  select cohort, date_diff('month', cohort, month) as since, count(distinct person) as ordered, count(distinct person) filter (where rented) as rented,
    coalesce(sum(rent) filter (where rented), 0) as rent
  from placed join people using (person) group by all
)
select cast(cohort as date) as cohort, cast(since as int) as months_since, people, coalesce(ordered, 0) as ordered, coalesce(rented, 0) as rented,
  coalesce(rent, 0) as rent, coalesce(ordered, 0) / people as return_rate
from grid left join active using (cohort, since)
