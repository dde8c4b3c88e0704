SELECT * EXCLUDE (_h) FROM training
