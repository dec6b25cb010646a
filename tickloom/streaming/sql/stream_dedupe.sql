SELECT DISTINCT * FROM refined
