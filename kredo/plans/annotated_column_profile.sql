SELECT p.*, d.definition FROM q_profile_columns p LEFT JOIN variable_definitions d USING (column_name)
