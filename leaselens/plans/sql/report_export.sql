-- Orders per merchant with the trimmed merchant name of its highest order id.
select merchant_id, regexp_replace(arg_max(merchant_name, id), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') as merchant_name,
  count(distinct id) as orders
from rental_orders group by merchant_id
