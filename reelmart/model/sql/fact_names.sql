-- The fact table of each kind of event.
FROM (VALUES ('rating', 'fact_user_rating'), ('belief', 'fact_belief'), ('recommendation', 'fact_recommendation'))
    AS facts(event, table_name)
