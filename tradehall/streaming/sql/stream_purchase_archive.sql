SELECT * FROM unarchived
