SELECT * FROM judged_commands WHERE action = 'submit'
