SELECT * FROM count_distinct_by_group
