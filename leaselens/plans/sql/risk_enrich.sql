-- Verdict statuses of each kept order: automatic and pre-shipping by trace, platform on the order date.
select order_id, trace_id, status_r, status_re, status_ra from {{_funnel_fact}}
