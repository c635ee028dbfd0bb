SELECT column_name, definition FROM variable_definitions
