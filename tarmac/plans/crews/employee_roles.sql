-- Each employee with their position in lower case and without spaces around it.
SELECT *, lower(trim(position, ' ')) AS crew_role FROM employees
