list_filter($1, lambda element, place: list_position($1, element) = place)
