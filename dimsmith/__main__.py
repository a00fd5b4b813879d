from dimsmith.cli import main

main()
