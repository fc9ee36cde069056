-- Final sessions of the event stream: the batch sessions without their event types.
select user_id, session_start, session_end, events from {{sessionize}}
