-- Notes of each order as one JSON array in seq order.
select order_id, to_json(list(describes order by seq)) as notes, count(*) as note_count
from order_notes group by order_id
