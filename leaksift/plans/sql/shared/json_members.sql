-- The members of an object, or the elements of an array, last first.
list_reverse([
    {'name': json_keys($1)[place], 'place': place - 1, 'value': value}
    FOR value, place IN CASE json_type($1) WHEN 'OBJECT' THEN json_extract($1, '$.*') ELSE json_extract($1, '$[*]') END
])
