SELECT * FROM ${rejected_messages}
