-- The rates once the whole change feed has arrived.
{{merged_attendance}}
