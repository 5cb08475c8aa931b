SELECT * FROM ${links}
