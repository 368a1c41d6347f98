SELECT * FROM $category_findings('Chat Tokens')
