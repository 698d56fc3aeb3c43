FROM {{periods}}
