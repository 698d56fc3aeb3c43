-- Payment codes and their names.
FROM (VALUES (1, 'Credit Card'), (2, 'Cash'), (3, 'No Charge'), (4, 'Dispute')) AS names (code, name)
