-- Distinct allowed values of each picklist.
SELECT DISTINCT list_name, value FROM picklists
