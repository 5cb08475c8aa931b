-- Every message, with its value as text in body if that is a JSON object.
SELECT * EXCLUDE (text), CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body
FROM (SELECT *, try(decode(msg_value)) AS text FROM tick_messages)
