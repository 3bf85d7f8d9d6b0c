"""DataFrame transformations.

Operators expect the columns ``user_id``, ``book_id``, ``is_read`` and ``rating``;
``interactions.project_ratings`` maps other column names to these. Ids may be integers or strings.

Operators that iterate, or choose a plan based on a row count, run those steps eagerly.
"""
